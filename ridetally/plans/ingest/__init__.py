"""Jobs that ingest incoming data into tables and export stored counts as text files."""
