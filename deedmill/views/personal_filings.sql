SELECT DISTINCT * FROM latest_personal_master
