WITH {{parsed}}, {{dest}}, {{rows}}, {{merged}}
SELECT * FROM merged
