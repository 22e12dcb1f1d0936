SELECT * FROM personal_parties
QUALIFY good_through_date = max(good_through_date) OVER (PARTITION BY document_id)
