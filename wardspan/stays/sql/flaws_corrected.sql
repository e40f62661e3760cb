-- Which of the protocol's three known flaws are corrected.
SELECT []::VARCHAR[] AS corrected
