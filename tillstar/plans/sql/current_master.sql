SELECT * FROM current_master
