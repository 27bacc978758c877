"""Staffing logic implemented as DataFrame transformations, with no file I/O."""
