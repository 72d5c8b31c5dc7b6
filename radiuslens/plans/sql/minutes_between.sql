SELECT DISTINCT time_received, time_delivered, date_diff('minute', time_received, time_delivered) AS minutes
FROM purchases WHERE time_received IS NOT NULL AND time_delivered IS NOT NULL
