"""Convert between raw log or roster lines and typed rows. This package does no file I/O."""
