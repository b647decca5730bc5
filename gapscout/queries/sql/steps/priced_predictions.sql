-- The stored predictions priced by how far they raise the score.
SELECT * FROM $priced(predictions_with_revenue)
