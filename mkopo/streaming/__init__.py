"""Reports kept current while payment lines arrive as a stream."""
