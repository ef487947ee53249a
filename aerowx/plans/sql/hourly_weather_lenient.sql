WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{lenient}}
SELECT * FROM lenient
