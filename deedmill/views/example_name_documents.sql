SELECT pl_xcoord AS x, pl_ycoord AS y, document_id, min(doc_amount) AS doc_amount,
       string_agg(party, '|' ORDER BY party) AS name_concat,
       strftime(min(doc_date), '%Y-%m-%d %H:%M:%S.%f') AS time, min(pl_unitsres) AS res_units
FROM (SELECT *, party_type_string || ':' || name AS party FROM real_flat_rows)
WHERE doc_type = 'MTGE' AND recorded_filed BETWEEN '2013-01-01' AND '2013-02-01'
GROUP BY pl_xcoord, pl_ycoord, document_id
HAVING contains(name_concat, 'VELMORRA')
