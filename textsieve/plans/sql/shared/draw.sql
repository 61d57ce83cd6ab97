('0x' || md5('42:' || text)[:8])::BIGINT
