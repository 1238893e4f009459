"""Native column expressions: lenient casts, UTC day arithmetic, text and code cleaning."""
