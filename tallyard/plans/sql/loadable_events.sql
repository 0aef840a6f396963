-- The events that a load puts into the fact tables.
-- uses: typed_events
SELECT * FROM typed_events WHERE target_table IS NOT NULL AND is_valid AND broken = []
