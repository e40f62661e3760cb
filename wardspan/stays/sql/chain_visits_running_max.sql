-- Stays that a nested visit can't split.
-- variant unsplit: chain_visits with flaws_corrected = SELECT ['split_stays'] AS corrected
SELECT * FROM unsplit
