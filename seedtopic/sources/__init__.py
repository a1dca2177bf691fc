"""Table schemas and readers, the raw comment-feed parser and model storage."""
