-- Closed kline elements typed as candles, nothing dropped.
SELECT response_id, pos, name, open_time_ms, open, high, low, close, volume, close_time_ms FROM ({typed_klines}) t
