SELECT * EXCLUDE (board) FROM all_time_leaders WHERE board = 'driver_wins'
