"""Source ingestion: discover, register, verify and convert files into the string-typed lake."""
