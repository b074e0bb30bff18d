-- Once all legs have arrived, the stream's swaps are those of the batch detection.
SELECT * FROM routed_swaps
