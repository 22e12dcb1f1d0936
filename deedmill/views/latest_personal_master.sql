SELECT * FROM personal_master
QUALIFY good_through_date = max(good_through_date) OVER (PARTITION BY document_id)
