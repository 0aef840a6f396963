-- uses: log_batches
SELECT line_id, batch IS NOT NULL AS is_batch, batch ->> '$.messageType' AS message_type,
       try_strptime(
           lpad((batch -> '$.year')::VARCHAR, greatest(4, length(batch -> '$.year'))::INT, '0')
           || '-' || (batch -> '$.month') || '-' || (batch -> '$.day'), '%Y-%m-%d'
       )::DATE AS batch_date,
       CASE WHEN is_batch THEN coalesce(json_array_length(batch, '$.logEvents'), 0)::INT END
       AS entry_count
FROM log_batches
