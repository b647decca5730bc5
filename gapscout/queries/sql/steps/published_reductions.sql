-- The two newest runs priced by how far they lower the score.
SELECT * FROM $reduced(published_returns)
