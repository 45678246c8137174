"""Tables updated by Structured Streaming as Parquet files arrive in a landing folder."""
