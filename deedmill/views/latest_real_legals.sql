SELECT * FROM real_legals
QUALIFY good_through_date = max(good_through_date) OVER (PARTITION BY document_id)
