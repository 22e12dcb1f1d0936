WITH versions AS (SELECT DISTINCT * FROM real_master)
SELECT b.document_id, b.good_through_date, a.good_through_date AS previous_date,
       list_where(
           ['borough', 'crfn', 'doc_amount', 'doc_date', 'doc_type', 'percent_transferred',
            'recorded_filed'],
           [a.borough IS DISTINCT FROM b.borough, a.crfn IS DISTINCT FROM b.crfn,
            a.doc_amount IS DISTINCT FROM b.doc_amount, a.doc_date IS DISTINCT FROM b.doc_date,
            a.doc_type IS DISTINCT FROM b.doc_type,
            a.percent_transferred IS DISTINCT FROM b.percent_transferred,
            a.recorded_filed IS DISTINCT FROM b.recorded_filed]) AS changed_fields,
       a.doc_amount AS old_amount, b.doc_amount AS new_amount
FROM versions b
ASOF JOIN versions a ON a.document_id = b.document_id AND b.good_through_date > a.good_through_date
WHERE len(changed_fields) > 0
