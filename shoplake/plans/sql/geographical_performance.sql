SELECT * FROM geographical_performance
