-- The minutes by which the zone of time text is ahead of UTC; null if it gives no offset.
(CASE regexp_extract($1, ':[\d.]+([+-])', 1) WHEN '+' THEN 1 WHEN '-' THEN -1 END) * (
    60 * try_cast(regexp_extract($1, '[+-](\d\d):?\d\d *$', 1) AS INTEGER)
    + try_cast(regexp_extract($1, '[+-]\d\d:?(\d\d) *$', 1) AS INTEGER)
)
