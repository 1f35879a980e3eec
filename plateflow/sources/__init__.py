"""Where readings come from and where results go: tables, the message stream, the decoder and the sinks."""
