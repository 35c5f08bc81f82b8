"""DataFrame-to-DataFrame operators.  I/O stays in ``spotgrid.sources``."""
