SELECT * FROM latest_real_parties
