SELECT
    * EXCLUDE (client),
    client.platform AS client_platform,
    client.network.kind AS client_network_kind,
    client.network.isp AS client_network_isp
FROM search_log
