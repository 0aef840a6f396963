-- uses: practice_tool_rollup
SELECT * EXCLUDE (is_subtotal) FROM practice_tool_rollup WHERE NOT is_subtotal
ORDER BY practice NULLS LAST, usage_count DESC, tool_name
