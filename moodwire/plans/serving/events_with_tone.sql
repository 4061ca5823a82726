SELECT * FROM news_events JOIN $event_avg_tone USING (global_event_id)
