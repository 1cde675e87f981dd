"""Jobs that follow a stream of bookings."""
