WITH findings(document_id, rule) AS (
    SELECT document_id, unnest([
        if(doc_amount < 0, 'negative_amount', NULL),
        if(percent_transferred < 0 OR percent_transferred > 100, 'percent_range', NULL),
        if(doc_date > recorded_filed, 'signed_after_recording', NULL)])
    FROM latest_real_master
    UNION ALL
    SELECT document_id, unnest([
        if(borough < 1 OR borough > 4, 'borough_range', NULL),
        if(least(block, lot) < 1, 'no_lot', NULL),
        if(list_has_all(['Y', 'N'], [easement, air_rights, subterranean_rights])
           AND partial_lot IN ('P', 'E'), NULL, 'flag_value')])
    FROM latest_real_legals
    UNION ALL
    SELECT document_id, 'party_role' FROM latest_real_parties WHERE party_type NOT IN (1, 2, 3)
)
SELECT document_id, rule, count(*) AS row_count FROM findings WHERE rule IS NOT NULL GROUP BY ALL
