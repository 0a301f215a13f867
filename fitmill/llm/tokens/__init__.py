"""Document tokenization and compressed token id files."""
