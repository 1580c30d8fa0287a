"""Job entry points that read from one location and write tables or files to another."""
