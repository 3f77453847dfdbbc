"""Addresses that rarely lead to text worth training on, as glob rules.

A rule sees ``.host/path?query`` without the fragment. ``**`` stands for any run of
characters, ``*`` for a run without ``/`` and ``?``, ``?`` for one such character and
``[...]`` for one of a set. Letters match in either case. A line that starts with ``allow``
makes an exception from the lines that start with ``block``.
"""

RULES = """
block *casino*.*/**
block *poker*.*/**
block *betting*.*/**
block *jackpot*.*/**
block *porn*.*/**
block *xxx*.*/**
block *escort*.*/**
block *camgirl*.*/**
block *viagra*.*/**
block *cialis*.*/**
block *cheap-*.*/**
block *-pills*.*/**
block *payday*loan*.*/**
block *replica-watch*.*/**
block *spam*.*/**
block *link-farm*.*/**
block *free-download*.*/**
block *torrent*.*/**
block *warez*.*/**
block *crack-serial*.*/**
block *.ads.*/**
block *.adserver.*/**
block *.doubleclick.*/**
block *.tracker.*/**
block *.tracking.*/**
block *.analytics.*/**
block *.click.*/**
block *.parked.*/**
block *.login.*/**
block *.accounts.*/**
block *.localhost*/**
block *.10.[0-9]*.[0-9]*.[0-9]*/**
block *.192.168.[0-9]*.[0-9]*/**
block *.127.0.0.[0-9]*/**
block */**/login*
block */**/signin*
block */**/signup*
block */**/register*
block */**/logout*
block */**/password-reset*
block */**/forgot-password*
block */**/account/**
block */**/my-account/**
block */**/checkout/**
block */**/cart/**
block */**/basket/**
block */**/wishlist/**
block */**/wp-admin/**
block */**/wp-login.php**
block */**/wp-json/**
block */**/xmlrpc.php**
block */**/cgi-bin/**
block */**/phpmyadmin/**
block */**/.git/**
block */**/.env
block */**/search/**
block */**/search?**
block */**/tag/*/page/[0-9]**
block */**/print/**
block */**/calendar/[0-9][0-9][0-9][0-9]/[0-9]**
block */**.jpg
block */**.jpeg
block */**.png
block */**.gif
block */**.webp
block */**.svg
block */**.ico
block */**.css
block */**.js
block */**.woff
block */**.woff2
block */**.ttf
block */**.mp3
block */**.mp4
block */**.avi
block */**.mov
block */**.zip
block */**.tar.gz
block */**.rar
block */**.7z
block */**.exe
block */**.dmg
block */**.apk
block */**.iso
block */**[?]**add-to-cart=**
block */**[?]**phpsessid=**
block */**[?]**jsessionid=**
block */**;jsessionid=**
block */**[?]**sessionid=**
block */**[?]**replytocom=**
block */**[?]**share=**
block */**[?]**action=edit**
block */**[?]**action=login**
block */**[?]**redirect=http**
block */**[?]**returnurl=**
block */**[?]**format=pdf**
allow *.anti-spam.*/**
allow *.antispam.*/**
allow */**/search-engine*/**
allow */**/research/**
"""
