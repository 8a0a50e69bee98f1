"""Models fitted on the stored bars."""
