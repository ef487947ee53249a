WITH {{parsed}}, {{dest}}, {{rows}}, {{merged}}, {{degree}}
SELECT * FROM degree
