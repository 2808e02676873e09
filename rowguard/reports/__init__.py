"""Read-only reports for privacy officers, catalog owners and analysts."""
