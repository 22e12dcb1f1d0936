SELECT DISTINCT * FROM latest_real_master
