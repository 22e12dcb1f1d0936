SELECT year(recorded_filed)::INTEGER AS year, doc_type, count(*) AS documents,
       avg(if(doc_amount > 0, 1, 0)) AS amount_share, count(doc_date) / count(*) AS doc_date_share,
       avg(if(crfn <> '', 1, 0)) AS crfn_share, avg(if(reel_nbr > 0, 1, 0)) AS reel_share
FROM real_documents GROUP BY ALL
