-- Latest rows that end a streak of three fresh, extreme and liquid rows.
SELECT * FROM ${latest_funding}
SEMI JOIN ${stream_anomaly_candidates} USING (exchange, symbol_canonical)
ORDER BY abs(apy_norm) DESC, exchange, symbol_canonical
