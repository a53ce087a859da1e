SELECT e.*, s.session_seq, s.session_id
FROM ${enrich_events} e JOIN ${assign_sessions} s USING (row_id)
