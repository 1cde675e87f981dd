-- Booking rows with a user, one per id, unchanged, with the confirmed flag.
SELECT DISTINCT ON (id) id, user_id, created_at, commission, pnr_number, origin, dest, travel_class,
       quota, pnr_number IS NOT NULL AS confirmed
FROM bookings WHERE user_id IS NOT NULL
