"""Writers: atomic folder commits, versioned tables and CSV report sets."""
