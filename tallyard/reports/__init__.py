"""Report functions that transform warehouse DataFrames into a result DataFrame.

Shared conventions:

* Token totals are input plus output tokens. Cache tokens are stored but not counted.
* Dates, hours and weeks are UTC, and weeks start on Monday.
* Rows are not deduplicated, negative values are included as is, and strings match exactly.
* Usage whose email is null or not in the employee directory forms one group with null attributes.
* Reports that accept ``by`` also group by those columns, computing all groups in a single pass.
  The columns must be present and non-null in the report's fact tables.
"""
