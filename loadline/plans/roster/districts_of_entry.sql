-- The ordered districts of the enclosing row, from its listed regions and its home district.
SELECT list_filter(names, lambda name, place: name IS NOT NULL AND list_position(names, name) = place)
FROM (SELECT list_concat(roster_regions, profile_regions, [nullif(home, '기타')]) AS names)
