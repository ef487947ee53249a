WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{hourly}}
SELECT * FROM hourly
