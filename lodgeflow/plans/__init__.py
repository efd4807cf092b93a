"""Table definitions of the medallion flow: silver conformance and gold marts."""
