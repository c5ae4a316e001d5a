"""Reports on network traffic by account and node."""
