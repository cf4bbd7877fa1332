"""Readers and writers: submission lines, corpus file grammars, datasets and sinks."""
