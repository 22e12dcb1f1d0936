SELECT p.*, d.recorded_filed
FROM latest_real_parties p JOIN real_deeds d USING (document_id)
WHERE party_type = 2
