WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{hourly}}, {{local_base}}, {{hourly_local}}
SELECT * FROM hourly_local
