"""Tables kept current from the review feed with Structured Streaming."""
