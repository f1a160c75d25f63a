"""DataFrame-to-DataFrame operators over punches, shifts, statuses and requests."""
