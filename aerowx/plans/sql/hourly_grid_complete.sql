WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{hourly}}, {{grid}}
SELECT * FROM grid_complete
