-- Whether a row with a town_key belongs on the shortlist.
town_key IN (
    'mataro', 'premiademar', 'granollers', 'argentona', 'santpoldemar', 'canetdemar',
    'caldesdestrac', 'arenysdemar'
) AND precio <= 120000 AND habitaciones >= 2 AND planta >= 1
