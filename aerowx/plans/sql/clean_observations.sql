WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}
SELECT * FROM clean
