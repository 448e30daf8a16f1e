"""Language identification features by ISO 639-1 code. Compiled from general knowledge, not derived from a corpus."""

# The most common words in everyday writing, in approximate descending order of frequency.
COMMON_WORDS = {
    "bg": "и на да се в е не за от че с това са си ще по като но много ми го как най така този беше има съм",
    "cs": "a se to je na že v jsem ale s do si tak co jak by z o mi za už jako když taky jen není ten má jsou "
    "ještě který byl moc proč děkuji",
    "da": "og det er i at jeg en ikke du på til har med den så af for der de som kan men et var hvad meget mig "
    "også noget godt hvor tak",
    "de": "die der und ich das ist nicht zu in es ein mit du den so auf sie von für auch eine was aber wie sich "
    "man im dem hat an er noch wenn nur mal sind war dass wir mir schon ja da mich sehr kann immer oder als aus "
    "bei einfach habe einen ihr dann wird gut haben mehr nach jetzt hier doch alle bin danke warum wirklich "
    "diese dieses mein kein über bitte wieder am um wer will also video",
    "en": "the i to and a you is it of this that s in for t my so was he on me with be are have but like not they "
    "just what your at all we his can how love one if do when who as from she people no about out an up has will "
    "or her there by get don why would good more now know really time much been very great see were had "
    "them their think than make did because best him only these still ever never thanks thank please too some "
    "watch here should could does our first then well am also video",
    "es": "de que la y el a en no es me lo los un por se con una para las mi te si pero como del más al yo su muy "
    "le este todo esta tu ya o son qué cuando eso hay tiene ser bien gracias también esto está solo porque "
    "mucho hace fue tan siempre nada sin mejor todos ese video vídeo",
    "fi": "ja on ei se että oli mutta kun niin tämä en ole hän mitä minä jos kuin nyt myös vain ovat hyvä kiitos "
    "todella miten",
    "fr": "de la le et je est à c les que pas un l il en des d une j ça tu pour ce qui vous a du mais on dans "
    "plus avec sur ne au qu n trop bien très me tout merci fait si comme moi ai sont elle mon cette nous même "
    "suis se y ou aussi vraiment faire ma être toujours pourquoi beaucoup vidéo",
    "hu": "a az és hogy nem is egy ez de meg van csak már én volt nagyon még ha mint vagy jó mert kell köszönöm",
    "id": "yang dan di ini itu saya tidak ada aku dari untuk dengan bisa juga ke ya apa kamu sudah tapi orang "
    "sama jadi banget kita kalau lagi sangat akan karena mau aja gak lebih semua adalah mereka kami dalam pada "
    "terima kasih sekali bagus suka saja seperti video",
    "it": "di che e la il è non a un per in una mi ma si sono con l ho da le i lo ti questo se come più io del ha "
    "anche ci della tutto al sei molto grazie solo cosa sempre perché questa gli quando me bene mio nel così "
    "fatto tutti davvero ancora video",
    "nl": "de het een ik en is van je dat niet in op te die zijn voor met maar dit ook wat er als zo aan heb was "
    "hij nog om wel dan naar heel heeft echt mijn deze bij jij we uit geen hoe kan goed veel leuk waarom video",
    "no": "og det er i jeg å en ikke du på til som har med at den så av for de kan men et var hva veldig meg "
    "også noe bra hvor takk",
    "pl": "nie i to się w na z że jest do a jak co ale tak o po za mi ja od mnie tym tylko już czy ten bardzo dla "
    "ma by są tego może jeszcze sobie było bo ty jestem dlaczego dzięki",
    "pt": "de que o a e é não eu do um da para com uma em se os no me mais por muito na você como meu mas isso as "
    "esse ele tem foi minha só seu já essa quando pra vai ser bem ao ela também está são tudo bom obrigado "
    "sempre ainda porque dos este todos mesmo vídeo",
    "ro": "și de în a la nu să că cu pe un o este mai ce e din pentru se am sunt care dar foarte eu asta ca "
    "fost cum bine mulțumesc",
    "ru": "и в не на я что с это как а то по но он у все так ты мне за вы очень из от же было когда только если "
    "меня спасибо ещё уже",
    "sv": "och det är att i jag en som på inte du för med har av till den så om men ett de kan var vad mycket "
    "mig också bra hur tack",
    "tl": "ang ng sa na mga ko at ako ay mo lang yung ka naman hindi po pa si may talaga ito niya para salamat",
    "tr": "bir bu ve çok de da ben ne için ama o mi gibi var daha sen en ya her kadar ile yok ki güzel bana beni "
    "sonra değil şey iyi nasıl neden diye olarak böyle hiç olan gerçekten teşekkürler video",
    "uk": "і не на в що я це з та як у до а але дуже за ви ми мені так все він для коли дякую вже",
    "vi": "là và không có của này tôi mình một được cho người thì mà quá rất những các với bạn anh em cũng đã",
}

# Letters each language uses outside a-z or the core alphabet of its script.
DISTINCTIVE_LETTERS = {
    "ar": "ةيكى",
    "bg": "ъ",
    "cs": "áčďéěíňřšťůýž",
    "da": "åæø",
    "de": "äöüß",
    "es": "áéíñóú",
    "fa": "پچژکگی",
    "fi": "äö",
    "fr": "àâçèéêëîôùûœ",
    "hu": "áéíóöőúüű",
    "it": "àèéìòù",
    "no": "åæø",
    "pl": "ąćęłńóśźż",
    "pt": "áàâãçéêíóôõú",
    "ro": "ăâîșț",
    "ru": "ыэё",
    "sv": "åäö",
    "tr": "çğıöşü",
    "uk": "ґєії",
    "ur": "ٹڈڑںھہےکگی",
    "vi": "àáâăêôơưđạảấầậắếềệịọốộớờợủứữự",
}

# Common three-letter suffixes of longer words.
SUFFIXES = {
    "de": "ung ich eit ten gen hen len ern sch cht ben nen che ige",
    "en": "ing ion ted ght lly ful ous ers ess ble ent est ked ned ely ity ver ome",
    "es": "ión ado ada dad nte mos ndo dos nes tos ero ido",
    "fr": "ent ion ais ait eur eux ire que ble tre ous ant ées ons",
    "id": "nya kan ang gan lah kah aan",
    "it": "one are ato nte ere lla tto gli nto ità ata imo",
    "nl": "ijk ing gen ten den ken ijn eid tje aar",
    "pl": "nie ego ych ski cie łem rze owa",
    "pt": "ção ado ada nte ndo ões nho nha mos ade",
    "tr": "lar ler yor dan den mak mek lik lık ini rum",
}

# Unicode ranges of non-Latin scripts, mapped to the languages that use them, most common first.
SCRIPTS = {
    (0x0380, 0x03FF): "el",
    (0x0400, 0x04FF): "ru uk bg",
    (0x0500, 0x057F): "hy",
    (0x0580, 0x05FF): "he",
    (0x0600, 0x06FF): "ar fa ur",
    (0x0900, 0x097F): "hi",
    (0x0980, 0x09FF): "bn",
    (0x0A00, 0x0A7F): "pa",
    (0x0A80, 0x0AFF): "gu",
    (0x0B80, 0x0BFF): "ta",
    (0x0C00, 0x0C7F): "te",
    (0x0C80, 0x0CFF): "kn",
    (0x0D00, 0x0D7F): "ml",
    (0x0D80, 0x0DFF): "si",
    (0x0E00, 0x0E7F): "th",
    (0x0E80, 0x0EFF): "lo",
    (0x1000, 0x107F): "my",
    (0x1080, 0x10FF): "ka",
    (0x1200, 0x137F): "am",
    (0x1780, 0x17FF): "km",
    (0x3000, 0x30FF): "ja",
    (0x4E00, 0x9FFF): "zh ja",
    (0xAC00, 0xD7FF): "ko",
}
