"""Entity resolution: link bookings of the same person and alias ids of the same booking."""
