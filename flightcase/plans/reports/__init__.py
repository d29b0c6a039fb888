"""Reports on the stored flights and case records."""
