"""Word statistics for any text corpus."""
