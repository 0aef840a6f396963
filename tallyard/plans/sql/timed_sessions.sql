-- Sessions with their length in minutes.
SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 60e6 AS minutes FROM sessions
