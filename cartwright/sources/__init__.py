"""Table readers and writers: declared schemas, shared scratch space and restartable sinks."""
