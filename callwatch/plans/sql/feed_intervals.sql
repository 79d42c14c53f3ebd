-- Feed lines with the start of their feed_monitor interval of receive time.
source_lines AS (
    SELECT make_timestamp(epoch_us(recv_time) - epoch_us(recv_time) % (1000 * s.batch_interval_ms)) AS batch_start,
           value, s.fire_only
    FROM feed_lines, (SELECT batch_interval_ms, fire_only FROM monitor_settings WHERE monitor_name = 'feed_monitor') s
)
